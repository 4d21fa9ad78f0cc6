-- The entries of the nine classes, with 0 for each value that is missing or implausible.
SELECT log_id, player_key, class_type,
       if(kills BETWEEN -9 AND 99, kills, 0) AS kills,
       if(deaths BETWEEN -9 AND 99, deaths, 0) AS deaths,
       if(dmg BETWEEN -999 AND 9999, dmg, 0) AS damage
FROM class_entries JOIN class_types USING (class_type)
