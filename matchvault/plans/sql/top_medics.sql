SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, steam_id) AS place,
       steam_id, metric_value
FROM (
    UNPIVOT (SELECT * FROM medic_totals) ON COLUMNS(* EXCLUDE (steam_id))
    INTO NAME metric VALUE metric_value
)
QUALIFY place <= 100
