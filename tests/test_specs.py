import pytest

from daybook.plans.snapshots.models import MODELS, get_all_fields
from daybook.sources.specs import SpecError, load_specs, get_vendor_spec, vendor_specs
from tests.support import PERIOD, make_notes_spec


def test_vendor_has_sixteen_sources_with_distinct_fingerprints():
    assert len({spec.fingerprint for spec in vendor_specs()}) == 16


@pytest.mark.parametrize("source", MODELS)
def test_each_model_reads_only_declared_columns(source):
    source_columns = {
        field.source_column for field in get_all_fields(MODELS[source], PERIOD.today)
    }
    assert source_columns <= set(get_vendor_spec(source).column_names)
    assert MODELS[source].key == get_vendor_spec(source).business_key


@pytest.mark.parametrize(
    "settings",
    [
        {"colour": "red"},
        {"name": "../notes"},
        {"columns": {}},
        {"columns": {"1st": "A"}},
        {"columns": {"__line_number": "A"}},
        {"columns": {"a": "A", "A": "B"}},
        {"columns": {"a": "A", "b": ["B", "A"]}},
        {"columns": {"a": {"type": "integer"}}},
        {"columns": {"a": {"header": "A", "type": "money"}}},
        {"columns": {"a": {"header": "A", "type": "integer", "suffix": "CR"}}},
        {"columns": {"a": {"header": "A", "type": "boolean", "true_words": ["no"]}}},
        {"business_key": ["z"]},
        {"partition_by": ["z"]},
        {"foreign_keys": [{"columns": ["z"], "parent": "clients"}]},
        {
            "foreign_keys": [
                {"columns": ["a"], "parent": "clients", "parent_columns": ["x", "y"]}
            ]
        },
        {"foreign_keys": [{"columns": ["a"]}]},
        {"disposition": "upsert"},
        {"strategy": "weekly"},
        {"date_regex": ""},
        {"delimiter": "||"},
        {"encoding": "utf-16"},
    ],
    ids=str,
)
def test_invalid_specs_are_rejected(settings):
    with pytest.raises(SpecError):
        make_notes_spec(**settings)


def test_load_specs_rejects_duplicate_source_names(tmp_path):
    for name in ("one.toml", "two.toml"):
        (tmp_path / name).write_text(
            'name = "notes"\npattern = "*.txt"\n[columns]\na = "A"\n'
        )
    with pytest.raises(SpecError, match="more than once"):
        load_specs(tmp_path)


def test_fingerprint_changes_only_on_semantic_differences():
    base_spec = make_notes_spec(
        columns={"a": ["A", "Ay"], "b": {"header": "B", "type": "date"}}
    )
    equivalent_spec = make_notes_spec(
        columns={
            "b": {
                "type": "date",
                "years": "prefer_past",
                "header": ["B"],
                "description": "When",
            },
            "a": ["Ay", "A"],
        },
        encoding="latin",
        disposition="merge",
    )
    changed_spec = make_notes_spec(
        columns={
            "a": ["A", "Ay"],
            "b": {"header": "B", "type": "date", "years": "pivot"},
        }
    )
    assert (
        base_spec.fingerprint == equivalent_spec.fingerprint != changed_spec.fingerprint
    )
