-- The connected components of `links (a, b)`: every node with the smallest node that it can reach.
WITH RECURSIVE both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT DISTINCT a AS node, a AS origin FROM both_ways
    UNION
    SELECT b, origin FROM reached JOIN both_ways ON a = node WHERE origin < b
)
SELECT node, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY node
