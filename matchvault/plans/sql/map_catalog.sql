SELECT raw_map, map, is_stopwatch, count(*) AS matches
FROM match_headers
WHERE raw_map IS NOT NULL
GROUP BY ALL
