import json

import pytest

from betaloom.errors import UnknownIndexError
from betaloom.operators.catalog import resolve_catalog, select_indices
from betaloom.plans.catalog import resolve_index_catalog
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.catalog_files import get_built_in_entries
from tests.comparison import collect_sorted_tuples


def config(**folders: str) -> str:
    indices = {
        name: {"name": name, "holdings_folder": folder}
        for name, folder in folders.items()
    }
    return json.dumps({"indices": indices}, indent=2)


def test_json_files_override_stored_entries_and_invalid_files_are_reported(
    spark, odd_dir, tmp_path
):
    # The prefix in the last file deliberately makes its JSON malformed.
    config_files = {
        "first.json": config(BROAD="first", FRESH="first"),
        "second.json": config(FRESH="second"),
        "twice.json": config(ONCE="early", TWICE="late").replace("ONCE", "TWICE"),
        "nothing.json": "{}",
        "invalid.json": config(FRESH="invalid", NOWHERE=""),
        "broken.json": "oops" + config(FRESH="broken"),
    }
    for name, text in config_files.items():
        (tmp_path / name).write_text(text)
    paths = [str(tmp_path / name) for name in [*config_files, "absent.json"]]

    catalog = resolve_index_catalog(spark, odd_dir, str(tmp_path), paths)
    folders = dict(collect_sorted_tuples(catalog, "index_name", "holdings_folder"))
    assert [folders.get(name) for name in ("BROAD", "FRESH", "TWICE", "NOWHERE")] == [
        "first",
        "second",
        "late",
        None,
    ]
    invalid_files = collect_sorted_tuples(
        Warehouse(spark, str(tmp_path)).report("dropped_config_files").read()
    )
    assert {path.rpartition("/")[2]: reason for path, reason in invalid_files} == {
        "absent.json": "does_not_parse",
        "broken.json": "does_not_parse",
        "invalid.json": "invalid_entry",
        "draft.json": "invalid_entry",
    }


def test_select_indices_raises_on_unknown_index(spark):
    catalog = resolve_catalog(get_built_in_entries(spark))
    assert collect_sorted_tuples(select_indices(catalog, ["DOW"]), "holdings_path") == [
        ("raw_data/DOW_holdings",)
    ]
    with pytest.raises(UnknownIndexError, match="'dow'"):
        select_indices(catalog, ["DOW", "dow"])
