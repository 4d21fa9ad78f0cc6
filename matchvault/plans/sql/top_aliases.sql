SELECT row_number() OVER (ORDER BY count DESC, steam_id, name) AS place, *
FROM alias_totals
QUALIFY place BETWEEN 51 AND 150
