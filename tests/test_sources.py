import os
import tempfile
import uuid

from pyspark.sql import types as T

from tallyflow.schemas import CONTACT_SCHEMA, LOG_SCHEMAS
from tallyflow.session import work_dir
from tallyflow.sources.sinks import JdbcStore, ParquetStore, declare_tables
from tallyflow.sources.tables import csv_scan, schema_from_sample

from fixtures import GOLDEN_CSV


def test_csv_scan_infers_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="tallyflow-csv-", dir="/tmp")
    path = os.path.join(folder, "bank.csv")
    with open(path, "w") as fh:
        fh.write(GOLDEN_CSV)
    df = csv_scan(spark, path)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in CONTACT_SCHEMA.fields]
    assert df.count() == 12
    assert schema_from_sample(spark, path) == df.schema


def test_declare_tables_is_idempotent(spark):
    store = ParquetStore(spark, work_dir(spark, "test-declare"))
    declare_tables(store)
    declare_tables(store)
    for name, schema in LOG_SCHEMAS.items():
        assert store.read(name, schema).count() == 0
    jdbc = JdbcStore(spark, f"jdbc:derby:memory:d{uuid.uuid4().hex[:8]};create=true",
                     {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    declare_tables(jdbc)
    declare_tables(jdbc)
    back = jdbc.read("bank_data", CONTACT_SCHEMA)
    assert back.count() == 0 and back.schema["default"].dataType == T.StringType()
