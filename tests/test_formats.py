"""Inputs kept in a format that has a schema of its own and refuses another."""

import os

from pyspark.sql.datasource import DataSource, DataSourceReader

from compare import assert_same_rows, data_root, duck
from odflow.plans import od_sql
from odflow.plans.od import read_output, run_od_job_on
from odflow.sources.tables import SCHEMAS, read_inputs_at, read_table


def strict_format() -> type[DataSource]:
    """A format that reads Parquet files, with all values kept as text, and only with the schema that it declares itself.

    Made here, not in the module, so that its code travels to the tasks.
    """

    class StrictReader(DataSourceReader):
        def __init__(self, path):
            self.path = path

        def read(self, partition):
            import pyarrow as pa
            import pyarrow.parquet as pq

            table = pq.read_table(self.path)
            yield from table.cast(pa.schema([(n, pa.string()) for n in table.column_names])).to_batches()

    class StrictTable(DataSource):
        @classmethod
        def name(cls):
            return "strict"

        def schema(self):
            names = next(s.fieldNames() for t, s in SCHEMAS.items() if t in self.options["path"])
            return ", ".join(f"`{n}` string" for n in names)

        def reader(self, schema):
            if any(f.dataType.typeName() != "string" for f in schema):
                raise ValueError("this format does not take a schema")
            return StrictReader(self.options["path"])

    return StrictTable


def test_the_job_reads_a_format_that_refuses_a_schema(spark, tmp_path):
    spark.dataSource.register(strict_format())
    base = os.path.join(data_root(), "sf0.001")
    names = ("pnr_segments", "distance_master", "location_master", "backtrack_master")
    inputs = read_inputs_at(spark, *(os.path.join(base, f"{n}.parquet") for n in names), fmt="strict")
    assert inputs.segments.schema == SCHEMAS["pnr_segments"]
    metrics = run_od_job_on(inputs, str(tmp_path / "out"))
    rows, cols = duck(od_sql.OD_OUTPUT_SQL, base)
    assert_same_rows(read_output(spark, metrics["path"]), rows, cols)


def test_parquet_keeps_its_pushdown(spark):
    found = read_table(spark, os.path.join(data_root(), "sf0.001", "pnr_segments.parquet"), "pnr_segments")
    plan = found.where("OPT_ALN_CD = 'EY'").select("PNRHash")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(OPT_ALN_CD,EY)" in plan and "FLT_NBR" not in plan
