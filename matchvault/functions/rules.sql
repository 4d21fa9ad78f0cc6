-- The rules of this package for SQL users. Patterns, limits and the document's type are filled in
-- from the Python modules beside this file, and tests hold each function to its column twin.

-- One id per account, or null for a malformed key.
CREATE OR REPLACE TEMPORARY FUNCTION normalize_steam_ids(player_keys ARRAY<STRING>)
RETURNS ARRAY<STRING>
RETURN transform(player_keys, k -> CASE
    WHEN NOT startswith(k, 'STEAM') THEN k
    WHEN k RLIKE r'{old_key}'
        THEN format_string('[U:1:%d]', bigint(substr(k, 9, 1)) + 2 * bigint(substr(k, 11)))
END);

CREATE OR REPLACE TEMPORARY FUNCTION normalize_steam_id(player_key STRING) RETURNS STRING
RETURN normalize_steam_ids(array(player_key))[0];

-- Keys by length and then by bytes.
CREATE OR REPLACE TEMPORARY FUNCTION order_keys(player_keys ARRAY<STRING>) RETURNS ARRAY<STRING>
RETURN coalesce(
    sort_array(transform(player_keys, k -> struct(octet_length(k), k AS k))).k, array()
);

-- The ids of a match's players.
CREATE OR REPLACE TEMPORARY FUNCTION extract_players(doc {doc}) RETURNS ARRAY<STRING>
RETURN normalize_steam_ids(order_keys(map_keys(doc.players)));

-- The keys, as written, of the players who used or dropped a charge.
CREATE OR REPLACE TEMPORARY FUNCTION extract_medics(doc {doc}) RETURNS ARRAY<STRING>
RETURN order_keys(map_keys(map_filter(doc.players, (k, p) -> greatest(p.drops, p.ubers) > 0)));

-- The first key under which a match lists a player, or the empty string.
CREATE OR REPLACE TEMPORARY FUNCTION un_normalize_steam_id(steam_id STRING, doc {doc})
RETURNS STRING
RETURN coalesce(
    get(order_keys(map_keys(doc.players)), int(array_position(extract_players(doc), steam_id)) - 1),
    ''
);

-- Whether a player's entry counts towards the medic totals.
CREATE OR REPLACE TEMPORARY FUNCTION is_medic_entry(drops BIGINT, ubers BIGINT) RETURNS BOOLEAN
RETURN drops IS NOT NULL AND greatest(drops, ubers) > 0;

-- A quotient that is 0 when the divisor is.
CREATE OR REPLACE TEMPORARY FUNCTION dpx(amount BIGINT, divisor BIGINT) RETURNS DOUBLE
RETURN IF(divisor = 0, 0, amount / divisor);

-- The same to 19 decimal places.
CREATE OR REPLACE TEMPORARY FUNCTION exact_dpx(amount BIGINT, divisor BIGINT) RETURNS DECIMAL(38,19)
RETURN IF(divisor = 0, 0, CAST(amount AS DECIMAL(19,0)) / CAST(divisor AS DECIMAL(19,0)));

CREATE OR REPLACE TEMPORARY FUNCTION clean_map_name(raw_map STRING) RETURNS STRING
RETURN regexp_replace(raw_map, r'{version_suffix}', '');

CREATE OR REPLACE TEMPORARY FUNCTION map_is_stopwatch(raw_map STRING) RETURNS BOOLEAN
RETURN (raw_map RLIKE r'{stopwatch}') IS TRUE;

CREATE OR REPLACE TEMPORARY FUNCTION greatest_counter(counters ARRAY<BIGINT>) RETURNS BIGINT
RETURN coalesce(array_max(counters), 0);

CREATE OR REPLACE TEMPORARY FUNCTION sum_counters(counters ARRAY<BIGINT>, least BIGINT, most BIGINT)
RETURNS BIGINT
RETURN coalesce(aggregate(filter(counters, n -> n >= least AND n <= most), 0L, (s, n) -> s + n), 0);

-- True for a valid team or class. A misspelled one is an error rather than a silent 0.
CREATE OR REPLACE TEMPORARY FUNCTION require_one_of(given STRING, allowed STRING) RETURNS BOOLEAN
RETURN IF(find_in_set(given, allowed) = 0, raise_error(given || ' is none of ' || allowed), true);

-- Both teams' entries of one class, and their plausible totals.
CREATE OR REPLACE TEMPORARY FUNCTION get_class_entries(doc {doc}, class_type STRING)
RETURN CASE WHEN require_one_of(class_type, '{classes}') THEN filter(
    flatten(array_compact(map_values(doc.players).class_stats)), entry -> entry.type = class_type
) END;

CREATE OR REPLACE TEMPORARY FUNCTION get_class_kills(doc {doc}, class_type STRING) RETURNS BIGINT
RETURN sum_counters(get_class_entries(doc, class_type).kills, {kills.least}, {kills.most});

CREATE OR REPLACE TEMPORARY FUNCTION get_class_deaths(doc {doc}, class_type STRING) RETURNS BIGINT
RETURN sum_counters(get_class_entries(doc, class_type).deaths, {deaths.least}, {deaths.most});

CREATE OR REPLACE TEMPORARY FUNCTION get_class_damage(doc {doc}, class_type STRING) RETURNS BIGINT
RETURN sum_counters(get_class_entries(doc, class_type).dmg, {damage.least}, {damage.most});

-- The top-level rounds in which a team captured first.
CREATE OR REPLACE TEMPORARY FUNCTION get_midfight_wins(doc {doc}, team STRING) RETURNS BIGINT
RETURN CASE WHEN require_one_of(team, '{teams}')
    THEN greatest(size(filter(doc.rounds.firstcap, side -> side = team)), 0)
END;

CREATE OR REPLACE TEMPORARY FUNCTION get_other_team(team STRING) RETURNS STRING
RETURN IF(team = 'Red', 'Blue', 'Red');

-- A played round by its place from 0, in either document layout.
CREATE OR REPLACE TEMPORARY FUNCTION get_round(doc {doc}, place INT)
RETURN get(IF(doc.has_rounds, doc.rounds, doc.info.rounds), place);

-- The events by which the attackers gained ground in the first or second round.
CREATE OR REPLACE TEMPORARY FUNCTION get_gains(doc {doc}, place INT)
RETURN filter(
    get_round(doc, place).events,
    e -> e.type = 'pointcap' OR (place = 1 AND e.type = 'round_win' AND e.team = 'Blue')
);

-- 1, 0 or -1 as Blue leads, is level or trails in captures. A last one that Red's winning attack
-- didn't log is counted.
CREATE OR REPLACE TEMPORARY FUNCTION capture_lead(
    blue_caps BIGINT, red_caps BIGINT, second_winner STRING
) RETURNS DOUBLE
RETURN sign(
    CAST(blue_caps AS DECIMAL(20)) - red_caps
    - IF(blue_caps > red_caps AND second_winner = 'Blue', 1, 0)
);

-- The same for time, with Red's time reset if the clock ran on into the second round.
CREATE OR REPLACE TEMPORARY FUNCTION time_lead(
    blue_time BIGINT, red_time BIGINT, clock ARRAY<BIGINT>
) RETURNS DOUBLE
RETURN sign(
    CAST(red_time AS DECIMAL(20)) - blue_time
    - IF(array_min(clock) > blue_time, array_max(clock), 0)
);

-- Blue if it leads. Captures outweigh time.
CREATE OR REPLACE TEMPORARY FUNCTION get_stopwatch_winner(doc {doc}) RETURNS STRING
RETURN IF(
    2 * capture_lead(
        greatest_counter(get_gains(doc, 0).point),
        greatest_counter(get_gains(doc, 1).point),
        get_round(doc, 1).winner
    ) + time_lead(
        greatest_counter(get_gains(doc, 0).time),
        greatest_counter(get_gains(doc, 1).time),
        get_round(doc, 1).events.time
    ) > 0,
    'Blue',
    'Red'
);

-- Whether a match is scored from its events, because its recorded scores cannot be trusted.
CREATE OR REPLACE TEMPORARY FUNCTION is_scored_by_events(doc {doc}) RETURNS BOOLEAN
RETURN map_is_stopwatch(doc.info.map) AND NOT doc.info.AD_scoring <=> 'true';

CREATE OR REPLACE TEMPORARY FUNCTION get_team_score(doc {doc}, team STRING) RETURNS BIGINT
RETURN CASE WHEN require_one_of(team, '{teams}') THEN IF(
    is_scored_by_events(doc),
    bigint(get_stopwatch_winner(doc) = team),
    coalesce(IF(team = 'Red', doc.teams.Red, doc.teams.Blue).score, 0)
) END;

-- The side with the higher score, or null for a draw.
CREATE OR REPLACE TEMPORARY FUNCTION get_winner(doc {doc}) RETURNS STRING
RETURN CASE
    WHEN is_scored_by_events(doc) THEN get_stopwatch_winner(doc)
    WHEN coalesce(doc.teams.Red.score, 0) > coalesce(doc.teams.Blue.score, 0) THEN 'Red'
    WHEN coalesce(doc.teams.Blue.score, 0) > coalesce(doc.teams.Red.score, 0) THEN 'Blue'
END;

CREATE OR REPLACE TEMPORARY FUNCTION get_wins(doc {doc}, team STRING) RETURNS BIGINT
RETURN CASE WHEN require_one_of(team, '{teams}') THEN bigint(get_winner(doc) <=> team) END;
