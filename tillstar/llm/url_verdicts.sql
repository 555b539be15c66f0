WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), judged AS (
    SELECT parsed.*, site || prefix AS rule, verdict,
           (SELECT max_by('*^' || word || '^*', (length(word), word))
            FROM unnest(['casino', 'poker', 'bets', 'betting', 'pills', 'viagra',
                         'adult', 'porn', 'xxx', 'ads', 'adserver', 'spam']) AS spam (word)
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS pattern
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       if(rule IS NULL, pattern, NULL) AS pattern
FROM judged
