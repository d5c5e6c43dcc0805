WITH RECURSIVE memberships AS (
    SELECT theme, company_key, count(*) OVER (PARTITION BY theme) AS members
    FROM (SELECT DISTINCT theme, company_key FROM theme_members WHERE theme IS NOT NULL)
), links AS (
    SELECT a.theme, b.theme AS other FROM memberships a JOIN memberships b USING (company_key)
    GROUP BY a.theme, b.theme, a.members, b.members HAVING 5 * count(*) >= a.members + b.members - count(*)
), reachable AS (
    SELECT theme, other FROM links
    UNION
    SELECT r.theme, l.other FROM reachable r JOIN links l ON l.theme = r.other
)
SELECT theme, members, min(other) AS family, count(*) AS family_size
FROM reachable JOIN (SELECT DISTINCT theme, members FROM memberships) USING (theme) GROUP BY ALL
