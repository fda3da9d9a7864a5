WITH links AS (SELECT id_a AS a, id_b AS b FROM {{collaboration_pairs}} WHERE shared_tickets >= 5)
SELECT node AS id_pessoa, component AS group_id, component_size AS group_size FROM {{linked_groups}}
