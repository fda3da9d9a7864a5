"""Explicit schemas for the tables that the jobs read and write.

Column names are Portuguese because the ticket service and the dashboards on top of silver use them.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
DATE = DateType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TICKET_KEY = "id_chamado"
FACT_KEY = "id_fato_chamado"

BRONZE = struct(
    id_chamado=LONG,
    titulo=TEXT,
    apoio=TEXT,
    etiqueta=TEXT,
    tipo=INT,
    aberto=TIME,
    resolvido=TIME,
    concluido=TIME,
    resolverplanejado=TIME,
    resolverestipulado=TIME,
    avaliacaonota=TEXT,
    avaliacaoobservacao=TEXT,
    situacao=INT,
    primeirainteracao=TIME,
    ultimaalteracao=TIME,
    countinteracaopublico=INT,
    countinteracaointerno=INT,
    solicitante_id=LONG,
    solicitante_nome=TEXT,
    responsavel_id=LONG,
    responsavel_nome=TEXT,
    unidade_id=LONG,
    unidade_nome=TEXT,
    departamento_id=TEXT,
    departamento_nome=TEXT,
    assunto_id=TEXT,
    assunto_nome=TEXT,
    tipo_origem=TEXT,
)

SILVER = struct(
    id_fato_chamado=TEXT,
    id_chamado=LONG,
    titulo=TEXT,
    data_referencia=DATE,
    assunto_id=LONG,
    assunto_nome=TEXT,
    situacao=INT,
    situacao_nome=TEXT,
    solicitante_id=LONG,
    solicitante_nome=TEXT,
    departamento_solicitante_nome=TEXT,
    responsavel_id=LONG,
    responsavel_nome=TEXT,
    departamento_responsavel_nome=TEXT,
    id_pessoa_apoio=LONG,
    nome_apoio=TEXT,
    departamento_apoio_nome=TEXT,
    tipo_origem=TEXT,
)

PEOPLE = struct(id_pessoa=LONG, nome_oficial=TEXT, departamento_nome=TEXT)

PAGES = struct(
    sync_id=LONG, page_no=INT, fetched_at=TIME, filters=TEXT, http_status=INT, body=TEXT
)

_TEXT_ID_NAME_SCHEMA = struct(id=TEXT, nome=TEXT)
_ID_NAME_SCHEMA = struct(id=LONG, nome=TEXT)

# Raw ticket payload from the service. Scalars are read as strings and cast later, so that one
# malformed value does not invalidate the whole record.
TICKET = struct(
    id=TEXT,
    titulo=TEXT,
    apoio=ArrayType(struct(pessoa=_ID_NAME_SCHEMA, externo=BooleanType())),
    etiqueta=ArrayType(_ID_NAME_SCHEMA),
    tipo=TEXT,
    aberto=TEXT,
    resolvido=TEXT,
    concluido=TEXT,
    resolverplanejado=TEXT,
    resolverestipulado=TEXT,
    avaliacaonota=TEXT,
    avaliacaoobservacao=TEXT,
    situacao=TEXT,
    primeirainteracao=TEXT,
    ultimaalteracao=TEXT,
    countinteracaopublico=TEXT,
    countinteracaointerno=TEXT,
    solicitante=_TEXT_ID_NAME_SCHEMA,
    responsavel=_TEXT_ID_NAME_SCHEMA,
    unidade=_TEXT_ID_NAME_SCHEMA,
    departamento=_TEXT_ID_NAME_SCHEMA,
    assunto=_TEXT_ID_NAME_SCHEMA,
)

DELIVERY = struct(arrival_id=LONG, received_at=TIME)
RAW_TICKETS = struct(DELIVERY, TICKET)
TICKET_UPDATES = struct(DELIVERY, BRONZE)
TICKET_PATCHES = struct(
    DELIVERY,
    id_chamado=LONG,
    resolvido=TIME,
    concluido=TIME,
    avaliacaonota=DoubleType(),
    situacao=INT,
    ultimaalteracao=TIME,
    responsavel_id=LONG,
    responsavel_nome=TEXT,
    tipo_origem=TEXT,
)
PEOPLE_CHANGES = struct(
    DELIVERY,
    id_pessoa=LONG,
    valid_from=TIME,
    removed=BooleanType(),
    nome_oficial=TEXT,
    departamento_nome=TEXT,
)
