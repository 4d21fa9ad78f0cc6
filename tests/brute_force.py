"""Pure Python reference implementations of the rules that SQL cannot express."""

import hashlib
import io
import json
import re
import zipfile
import zlib

INVALID = object()


def load_json(text: str | None):
    """Parse strict JSON, returning ``INVALID`` for null or malformed input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return (
            INVALID
            if text is None
            else json.loads(text, parse_constant=reject_constant)
        )
    except ValueError:
        return INVALID


def field(value, *path: str):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def as_int64(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def player_id(key: str) -> str | None:
    if not key.startswith("STEAM"):
        return key
    if re.fullmatch("[0-9]", key[8:9]) and re.fullmatch("[0-9]{1,18}", key[10:]):
        return f"[U:1:{int(key[8]) + 2 * int(key[10:])}]"
    return None


def rejection_reason(body: str | None) -> str | None:
    document = load_json(body)
    if document is INVALID:
        return "invalid_json"
    entries = list(_players(document).values())
    numbers = [field(document, "info", "total_length")]
    numbers += [field(document, "teams", team, "score") for team in ("Red", "Blue")]
    numbers += [
        field(entry, name) for entry in entries for name in ("heal", "ubers", "drops")
    ]
    arrays = [
        field(document, "rounds"),
        *[field(entry, "class_stats") for entry in entries],
    ]
    if (
        not isinstance(field(document, "players"), dict | None)
        or not all(isinstance(value, list | None) for value in arrays)
        or any(value is not None and as_int64(value) is None for value in numbers)
    ):
        return "bad_type"
    return first_violated_rule(document)


def first_violated_rule(document) -> str | None:
    """Return the first archive rule a document violates, treating mistyped values as missing."""
    players = _players(document)
    medics = []
    for key, entry in players.items():
        heal, ubers, drops = (
            as_int64(field(entry, name)) for name in ("heal", "ubers", "drops")
        )
        if drops is not None and (drops > 0 or (ubers or 0) > 0):
            medics.append((player_id(key), heal, ubers))
    length = as_int64(field(document, "info", "total_length"))
    raw_map = field(document, "info", "map")
    version_pattern = (
        r"(_(a|b|beta|u|r|v|rc|final|comptf|ugc)?[0-9]*[a-z]?|[0-9]+[a-z]?)?"
    )

    if any(player_id(key) is None for key in players):
        return "bad_player_id"
    if any(None in (heal, ubers, length) for _, heal, ubers in medics):
        return "missing_medic_field"
    if len({steam_id for steam_id, _, _ in medics}) < len(medics):
        return "duplicate_medic"
    if (
        length is None
        and raw_map is not None
        and not re.fullmatch(version_pattern, str(raw_map))
    ):
        return "missing_length"
    return None


def unzip(payload: bytes | None) -> dict[str, bytes] | None:
    """Return a zip's file contents by name, or ``None`` if the payload is invalid."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        members = {
            member.filename: archive.read(member) for member in archive.infolist()
        }
    except (zipfile.BadZipFile, zlib.error):
        return None
    if any(re.search(r"\A/|(\A|/)\.\.(/|\Z)", name) for name in members):
        return None
    return {
        name: content for name, content in members.items() if not name.endswith("/")
    }


def latest_good_zips(downloads: list[tuple]) -> dict[int, tuple]:
    """Return ``(fetched_at, files)`` for each id's latest valid zip."""
    extracted = [
        (log_id, fetched_at, unzip(payload))
        for log_id, fetched_at, payload in downloads
    ]
    sorted_zips = sorted(extracted, key=lambda download: download[1])
    return {
        log_id: (time, files)
        for log_id, time, files in sorted_zips
        if files is not None
    }


def bucket_folder(log_id: int) -> str:
    return "/".join(f"{int(log_id / size) * size:07d}" for size in (1_000_000, 1_000))


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def _players(document) -> dict:
    players = field(document, "players")
    return players if isinstance(players, dict) else {}
