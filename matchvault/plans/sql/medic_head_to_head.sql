SELECT medic AS medic_a, opponent AS medic_b, count(*) AS meetings,
       count(*) FILTER (points = 1) AS wins_a,
       count(*) FILTER (points = 0) AS wins_b,
       count(*) FILTER (points = 0.5) AS draws,
       try_cast(sum(drops) AS BIGINT) AS drops_a, try_cast(sum(opponent_drops) AS BIGINT) AS drops_b
FROM medic_meetings
WHERE medic < opponent
GROUP BY medic, opponent
