WITH sites (verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
patterns AS (
    SELECT unnest(['ads.*', 'adserver.*', 'tracking.*', '*/wp-admin/*', '*/wp-login.php', '*/cgi-bin/*', '*/login^*',
        '*/signup^*', '*/cart^*', '*/checkout^*', '*/feed^', '*/sitemap.xml', '*/robots.txt', '*.exe', '*.zip',
        '*.jpg', '*.png', '*.css', '*.js']) AS pattern),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, site || prefix AS rule,
    coalesce(sites.verdict, CASE WHEN pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict, pattern
FROM parsed
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
LEFT JOIN patterns ON site IS NULL AND regexp_full_match(
    host || path, replace(replace(replace(pattern, '.', '\.'), '^', '([^A-Za-z0-9]|$)'), '*', '.*'), 's')
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC, len(pattern) DESC, pattern DESC) = 1
