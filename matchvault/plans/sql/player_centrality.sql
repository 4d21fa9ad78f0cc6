WITH RECURSIVE shares AS (
    SELECT *, shared / sum(shared) OVER (PARTITION BY steam_id) AS share,
           count(DISTINCT steam_id) OVER () AS players
    FROM shared_matches
),
scores(iteration, steam_id, teammates, score) AS (
    SELECT 0, steam_id, count(*), 1 / players FROM shares GROUP BY steam_id, players
    UNION ALL
    SELECT iteration + 1, teammate_id, count(*), 0.15::DOUBLE / players + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (steam_id)
    WHERE iteration < 20
    GROUP BY iteration, teammate_id, players
)
SELECT * EXCLUDE (iteration) FROM scores WHERE iteration = 20
