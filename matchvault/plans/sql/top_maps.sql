SELECT row_number() OVER (ORDER BY count DESC, map) AS place, *
FROM map_totals
QUALIFY place <= 25
