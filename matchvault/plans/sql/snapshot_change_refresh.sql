SELECT snapshot, steam_id, alias, field,
       CASE WHEN earlier.field IS NULL THEN 'inserted'
            WHEN later.field IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       earlier.value AS old_value, later.value AS new_value
FROM snapshot_fields earlier
FULL JOIN final_snapshot_fields later USING (snapshot, steam_id, alias, field)
WHERE earlier.value IS DISTINCT FROM later.value
