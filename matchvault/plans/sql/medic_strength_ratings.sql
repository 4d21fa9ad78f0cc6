WITH RECURSIVE ratings(iteration, steam_id, meetings, points, strength) AS (
    SELECT 0, medic, count(*), sum(points), 1::DOUBLE FROM medic_meetings GROUP BY medic
    UNION ALL
    SELECT own.iteration + 1, own.steam_id, own.meetings, own.points,
           (own.points + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM medic_meetings
    JOIN ratings own ON own.steam_id = medic
    JOIN ratings other ON other.steam_id = opponent
    WHERE own.iteration < 20
    GROUP BY own.iteration, own.steam_id, own.meetings, own.points, own.strength
)
SELECT * EXCLUDE (iteration) FROM ratings WHERE iteration = 20
