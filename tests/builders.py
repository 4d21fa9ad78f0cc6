"""Builders for small test documents and tables. All data is synthetic."""

import io
import json
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchvault.sources.tables import SCHEMAS

START = datetime(2024, 1, 1)
START_EPOCH = 1_704_067_200

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def account(number: int) -> str:
    return f"[U:1:{number}]"


def old_key(number: int) -> str:
    return f"STEAM_0:{number % 2}:{number // 2}"


def make_medic(
    drops: int = 1, ubers: int = 4, heal: int = 1000, team: str = "Red"
) -> dict:
    return {"team": team, "heal": heal, "ubers": ubers, "drops": drops}


def make_match(
    players: dict | None = None,
    map_name: str = "cp_mill",
    length: int = 600,
    **extra_fields,
) -> str:
    info = {"map": map_name, "total_length": length}
    return json.dumps(
        {"success": True, "info": info, "players": players or {}, **extra_fields}
    )


def make_listing(*entries: tuple[int, int]) -> str:
    """Build a JSON listing from ``(id, seconds after START)`` entries."""
    logs = [
        {"id": log_id, "date": START_EPOCH + seconds} for log_id, seconds in entries
    ]
    return json.dumps({"success": True, "logs": logs})


def make_settled_poll(poll_id: int, frontier: int) -> tuple:
    return (
        poll_id,
        timestamp_at(10_000 + poll_id),
        make_listing((frontier + 1, 10_000), (frontier, 0)),
    )


def make_zip(*members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_archive_df(spark: SparkSession, *bodies: str) -> DataFrame:
    """Build an archive DataFrame from document bodies, with ids starting at 1."""
    return make_df(
        spark,
        [(n, body, timestamp_at(n)) for n, body in enumerate(bodies, 1)],
        "logs_raw",
    )


def add_file(
    folder: Path | str,
    table: str,
    rows: list[tuple],
    subdir: str = "",
    omit: str | None = None,
) -> Path:
    """Add a Parquet file to an input table or its ``subdir``, optionally omitting a column."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = Path(folder) / f"{table}.parquet" / subdir
    path.mkdir(parents=True, exist_ok=True)
    file = path / f"part-{len(list(path.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema).drop_columns(omit or []), file)
    return file


def write_tables(folder: Path, **tables: list[tuple] | None) -> str:
    """Write the input tables to a folder. ``None`` skips a table; unspecified tables are empty."""
    for name in SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            add_file(folder, name, rows)
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    return [tuple(row[name] for name in names) for row in rows]
