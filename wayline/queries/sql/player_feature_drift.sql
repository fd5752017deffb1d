WITH accounts AS (
    SELECT true AS is_old, country, gender,
           [age, friend_count, lifetime, game1, game2, game3, game4]::DOUBLE[] AS numbers
    FROM {flagged_players} WHERE country IS NOT NULL AND list_count(numbers) = 7
    UNION ALL
    SELECT false, f[7], (trim(f[4], ' ') = 'male')::INT, [try_cast(x AS DOUBLE) FOR x IN [f[5]] || f[9:14]]
    FROM {player_line_classes} WHERE status = 'well_formed'
), measured AS (
    SELECT is_old, unnest(numbers) AS number,
           unnest(['age', 'friend_count', 'lifetime', 'game1', 'game2', 'game3', 'game4']) AS feature
    FROM accounts
), cuts AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS points
    FROM (SELECT feature, list(number ORDER BY number) AS sorted FROM measured WHERE is_old GROUP BY ALL)
), binned AS (
    SELECT is_old, feature, len([x FOR x IN points IF x < number])::VARCHAR AS bin
    FROM measured JOIN cuts USING (feature)
    UNION ALL SELECT is_old, 'country', country FROM accounts
    UNION ALL SELECT is_old, 'gender', gender::VARCHAR FROM accounts
), shares AS (
    SELECT feature, a / sum(a) OVER own AS earlier, b / sum(b) OVER own AS later
    FROM (SELECT feature, bin, count_if(is_old) + 0.5 AS a, count_if(NOT is_old) + 0.5 AS b
          FROM binned GROUP BY ALL)
    WINDOW own AS (PARTITION BY feature)
), gaps AS (
    SELECT feature, abs(sum(a) OVER so_far / sum(a) OVER own - sum(b) OVER so_far / sum(b) OVER own) AS gap
    FROM (SELECT feature, number, count_if(is_old) AS a, count_if(NOT is_old) AS b FROM measured GROUP BY ALL)
    WINDOW own AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY number)
)
SELECT feature, count(*) AS bins, sum((later - earlier) * ln(later / earlier)) AS psi, max(ks) AS ks
FROM shares LEFT JOIN (SELECT feature, max(gap) AS ks FROM gaps GROUP BY ALL) USING (feature)
WHERE (SELECT count(DISTINCT is_old) FROM accounts) = 2
GROUP BY feature
