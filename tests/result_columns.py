"""Expected query output schemas: the column names, order and types that downstream consumers rely on."""

BRONZE_SCHEMA = """id_chamado bigint, titulo string, apoio string, etiqueta string, tipo int, aberto timestamp_ntz,
    resolvido timestamp_ntz, concluido timestamp_ntz, resolverplanejado timestamp_ntz,
    resolverestipulado timestamp_ntz, avaliacaonota string, avaliacaoobservacao string, situacao int,
    primeirainteracao timestamp_ntz, ultimaalteracao timestamp_ntz, countinteracaopublico int,
    countinteracaointerno int, solicitante_id bigint, solicitante_nome string, responsavel_id bigint,
    responsavel_nome string, unidade_id bigint, unidade_nome string, departamento_id string,
    departamento_nome string, assunto_id string, assunto_nome string, tipo_origem string"""
SILVER_SCHEMA = """id_fato_chamado string, id_chamado bigint, titulo string, data_referencia date, assunto_id bigint,
    assunto_nome string, situacao int, situacao_nome string, solicitante_id bigint, solicitante_nome string,
    departamento_solicitante_nome string, responsavel_id bigint, responsavel_nome string,
    departamento_responsavel_nome string, id_pessoa_apoio bigint, nome_apoio string,
    departamento_apoio_nome string, tipo_origem string"""
