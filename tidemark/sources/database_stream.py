"""A database table as a stream of its new rows.

``spark.readStream.format("database_rows")`` follows a column that only grows
as rows are committed, such as an arrival time or a row number. Each
micro-batch holds the rows above the last value read, up to the greatest
value then present, and the stream's checkpoint keeps that value, so a
stopped stream goes on where it was. Reading the same range again gives the
same rows as long as the database keeps them.

The database is reached through any Python module that follows DB-API 2.0.
Options:

* ``module``: that module's name, which executors must be able to import;
* ``connect``: JSON object of arguments for its ``connect`` function;
* ``table`` and ``column``: the table to read and the column to follow;
* ``partitions``: parallel range scans per micro-batch (8 by default), for a whole-number column;
* ``fetchsize``: rows fetched, and handed to Spark, at a time (10,000 by default).

The schema given to the reader names the columns to read. Rows without a value
in the followed column are never read. For a timestamp column, a whole number
counts microseconds since 1970, and a time without a zone is in UTC.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from importlib import import_module

import pyarrow as pa
from pyspark.sql import SparkSession, types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

UTC = dt.timezone.utc


def _column(values: list, field: pa.Field) -> pa.Array:
    if pa.types.is_timestamp(field.type):
        values = [dt.datetime.fromisoformat(v) if isinstance(v, str) else v for v in values]
        values = [v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) and v.tzinfo is None else v for v in values]
    return pa.array(values, field.type)


class RangePartition(InputPartition):
    """Rows whose followed value is above ``after`` (None: from the first on) and at most ``upto``."""

    def __init__(self, after, upto):
        self.after, self.upto = after, upto


class DatabaseRowsReader(DataSourceStreamReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.module, self.connect = options["module"], json.loads(options["connect"])
        self.table, self.column = options["table"], options["column"]
        self.parts, self.fetchsize = int(options.get("partitions", 8)), int(options.get("fetchsize", 10_000))

    def _fetch(self, query: str, values: list) -> Iterator[list[tuple]]:
        """Run a query with a ``{}`` for each value; gives its rows in lists."""
        module = import_module(self.module)
        marks = {"qmark": "?", "numeric": ":{}", "named": ":{}"}.get(module.paramstyle, "%s")
        connection = module.connect(**self.connect)
        try:
            cursor = connection.cursor()
            cursor.execute(query.format(*(marks.format(i + 1) for i in range(len(values)))), values)
            while rows := cursor.fetchmany(self.fetchsize):
                yield rows
        finally:
            connection.close()

    def initialOffset(self) -> dict:
        return {"upto": None}

    def latestOffset(self) -> dict:
        [[(greatest,)]] = self._fetch(f"SELECT MAX({self.column}) FROM {self.table}", [])
        return {"upto": greatest.isoformat(" ") if isinstance(greatest, dt.datetime) else greatest}

    def partitions(self, start: dict, end: dict) -> list[RangePartition]:
        after, upto = start["upto"], end["upto"]
        if upto is None or upto == after:
            return []
        if not isinstance(upto, int):
            return [RangePartition(after, upto)]
        least = after
        if after is None:
            [[(first,)]] = self._fetch(f"SELECT MIN({self.column}) FROM {self.table}", [])
            least = first - 1
        cuts = sorted({least + (upto - least) * i // self.parts for i in range(self.parts + 1)})
        return [RangePartition(a, b) for a, b in zip(cuts, cuts[1:])]

    def read(self, partition: RangePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        query = f"SELECT {', '.join(self.schema.fieldNames())} FROM {self.table} WHERE {self.column} <= {{}}"
        values = [partition.upto]
        if partition.after is not None:
            query, values = query + f" AND {self.column} > {{}}", [partition.upto, partition.after]
        for rows in self._fetch(query, values):
            yield pa.RecordBatch.from_arrays([_column(list(c), f) for c, f in zip(zip(*rows), schema)], schema=schema)


class DatabaseRows(DataSource):
    @classmethod
    def name(cls) -> str:
        return "database_rows"

    def streamReader(self, schema: T.StructType) -> DatabaseRowsReader:
        return DatabaseRowsReader(schema, self.options)


def database_stream(spark: SparkSession, schema: T.StructType, module: str, connect: dict, table: str, column: str, **options):
    """New rows of ``table`` as a streaming DataFrame; see the module's text for the options."""
    spark.dataSource.register(DatabaseRows)
    named = {"module": module, "connect": json.dumps(connect), "table": table, "column": column, **options}
    return spark.readStream.format(DatabaseRows.name()).schema(schema).options(**named).load()
