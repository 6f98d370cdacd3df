"""Entity specs agree with the delivered tables and with each other."""

from __future__ import annotations

from quayside.sources.delivered import read_delivered
from quayside.specs import BY_FOLDER, BY_NAME, LANDED, REFERENCES, STAGED


def test_specs_match_delivered_schemas(spark, small_dir):
    for spec in LANDED:
        delivered = read_delivered(spark, small_dir, spec.delivered).schema
        assert [f.name for f in delivered] == spec.column_names + ["ingest_date"], spec.name
        types = {f.name: f.dataType for f in delivered}
        for column, dtype in spec.columns:
            assert types[column] == dtype, (spec.name, column)


def test_keys_folders_and_references_are_consistent():
    assert len(BY_NAME) == len(LANDED) == len(BY_FOLDER) == 9
    for spec in STAGED:
        assert spec.key and set(spec.key) <= set(spec.column_names)
        assert spec.file_name.endswith(".csv")
    for ref in REFERENCES:
        assert ref.child_column in ref.child.column_names
        assert ref.parent_column in ref.parent.key
