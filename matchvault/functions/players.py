"""Column expressions for player ids, rosters and identifying medic entries in ``players``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchvault.functions.arrays import deduplicate_sorted, array_or_empty

# Legacy key format STEAM_u:X:Y, with X at position 9 and Y starting at position 11.
OLD_KEY_PATTERN = r"(?s)\ASTEAM...[0-9].[0-9]{1,18}\z"

# With at least this many drops in one match, the counter is assumed to be stuck.
STUCK_DROPS = 15


def player_id(key: Column) -> Column:
    """Normalize a key to a canonical id: ``STEAM_u:X:Y`` becomes ``[U:1:N]`` with N = X + 2Y.

    Malformed keys starting with ``STEAM`` return null. All other keys are returned unchanged.
    """
    account_id = (
        key.substr(9, 1).try_cast("long") + key.substr(11, 18).try_cast("long") * 2
    )
    normalized_id = F.concat(F.lit("[U:1:"), account_id.cast("string"), F.lit("]"))
    return F.when(~key.startswith("STEAM"), key).when(
        key.rlike(OLD_KEY_PATTERN), normalized_id
    )


def is_bot(steam_id: Column) -> Column:
    """Return whether the id belongs to a bot."""
    return steam_id.startswith("BOT")


def held_charge(entry: Column) -> Column:
    """Return whether the player used or dropped a charge, which only a medic can do."""
    return (entry["drops"] > 0) | (entry["ubers"] > 0)


def is_medic_entry(entry: Column) -> Column:
    """Return whether the entry counts towards medic totals (held a charge, non-null ``drops``)."""
    return held_charge(entry) & entry["drops"].isNotNull()


def medic_entries(players: Column) -> Column:
    """Return a match's medic entries as an array, adding a ``steam_id`` field to each."""
    medics = F.filter(
        F.map_entries(players), lambda player: is_medic_entry(player["value"])
    )
    return array_or_empty(
        F.transform(
            medics,
            lambda player: player["value"].withField(
                "steam_id", player_id(player["key"])
            ),
        )
    )


def ordered_keys(players: Column) -> Column:
    """Return the raw keys sorted by byte length and then by bytes, regardless of source order."""
    keys_with_length = F.transform(
        F.map_keys(players), lambda key: F.struct(F.octet_length(key), key.alias("key"))
    )
    return array_or_empty(F.sort_array(keys_with_length)["key"])


def player_ids(players: Column) -> Column:
    """Return a match's player ids in key order. An account listed under two keys appears twice."""
    return F.transform(ordered_keys(players), player_id)


def medic_keys(players: Column, corrected: bool = False) -> Column:
    """Return the raw keys of players who held a charge, or their canonical ids if ``corrected``."""
    medics = F.map_filter(players, lambda _, entry: held_charge(entry))
    return player_ids(medics) if corrected else ordered_keys(medics)


def original_key(steam_id: Column, players: Column) -> Column:
    """Return the player's first raw key in the match, or an empty string if there is none."""
    matching_keys = F.filter(
        ordered_keys(players), lambda key: player_id(key) == steam_id
    )
    return F.coalesce(F.get(matching_keys, 0), F.lit(""))


def name_uses(names: Column) -> Column:
    """Return sorted, distinct ``(steam_id, name)`` pairs, dropping malformed keys and null names."""
    pairs = F.transform(
        F.map_entries(names),
        lambda entry: F.struct(
            player_id(entry["key"]).alias("steam_id"), entry["value"].alias("name")
        ),
    )
    valid_pairs = F.filter(
        pairs, lambda pair: pair["steam_id"].isNotNull() & pair["name"].isNotNull()
    )
    return array_or_empty(deduplicate_sorted(F.sort_array(valid_pairs)))
