"""SQL jobs that query the views and functions of :mod:`matchvault.catalog`."""

from pyspark.sql import DataFrame, SparkSession

from matchvault import catalog

MEDIC_MAP_REPORT_SQL = """
WITH games AS (
    SELECT clean_map_name(doc.info.map) AS map,
           map_is_stopwatch(doc.info.map) AS stopwatch,
           get_winner(doc) AS winner,
           doc.players
    FROM matches
),
entries AS (
    SELECT normalize_steam_id(player_key) AS steam_id, map, stopwatch, winner, player
    FROM games LATERAL VIEW explode(players) AS player_key, player
    WHERE map <> '' AND is_medic_entry(player.drops, player.ubers)
),
per_map AS (
    SELECT steam_id, map,
           count(*) AS games,
           sum(CAST(player.drops AS DECIMAL(38, 0))) AS drops,
           sum(CAST(player.ubers AS DECIMAL(38, 0))) AS ubers,
           count_if(stopwatch) AS stopwatch_games,
           count_if(player.team = winner) AS wins
    FROM entries
    GROUP BY steam_id, map
)
SELECT steam_id, map, name, m.games,
       try_cast(m.drops AS BIGINT) AS drops,
       try_cast(m.ubers AS BIGINT) AS ubers,
       if(m.ubers = 0, 0, double(m.drops) / double(m.ubers)) AS dpu,
       stopwatch_games, wins
FROM per_map m JOIN ranked_medic_stats USING (steam_id)
"""

# Medic charge build times, read from a JSON path not in any schema and joined to totals and names.
CHARGE_BUILD_TIMES_SQL = """
WITH charges AS (
    SELECT normalize_steam_id(player_key) AS steam_id,
           try_cast(player:medicstats.avg_time_to_build AS DOUBLE) AS seconds
    FROM logs_raw
    LATERAL VIEW explode(try_cast(json:players AS MAP<STRING, VARIANT>)) AS player_key, player
),
timed AS (
    SELECT steam_id, count(*) AS timed_games, min(seconds) AS best_build, avg(seconds) AS mean_build
    FROM charges
    WHERE seconds IS NOT NULL
    GROUP BY steam_id
)
SELECT steam_id, name, url, games, dpu, timed_games, best_build, mean_build
FROM timed
JOIN medic_stats USING (steam_id)
LEFT JOIN user_names USING (steam_id)
LEFT JOIN vanity_urls USING (steam_id)
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = CHARGE_BUILD_TIMES_SQL
) -> DataFrame:
    """Run an ad hoc SQL statement against the archive, facts, totals, snapshots and registry."""
    return catalog.run_query(
        spark, catalog.get_folder_relations(spark, data_dir), statement
    )


def sql_medic_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ranked medic's performance per map."""
    return adhoc_sql(spark, data_dir, MEDIC_MAP_REPORT_SQL)
