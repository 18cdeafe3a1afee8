"""End-to-end CLI tests, from CSV import to the printed search response."""

import json

import pytest

from placeloom.cli import main
from placeloom.sources.csv_files import HEADER


def test_import_compact_search_and_withdraw(spark, tmp_path, capsys):
    def run_cli(*args: str):
        main(args)
        return json.loads(capsys.readouterr().out or "null")

    footprint = (
        "POLYGON ((-112.075 33.488, -112.073 33.488, -112.074 33.489, -112.075 33.488))"
    )
    (tmp_path / "delivery.csv").write_text(
        f"{HEADER}\nt-1,mall,,,Auto,Tires,,08501,Wheel House,33.4884,-112.074,US,Mesa,AZ,"
        f'"{{""Sun"":[]}}",POLYGON,"{footprint}"\n'
    )
    catalog_path = str(tmp_path / "catalog")
    ledger_entry = run_cli(
        "import", catalog_path, str(tmp_path / "delivery.csv"), "--batch", "1"
    )
    assert (ledger_entry["new_places"], ledger_entry["new_placeholders"]) == (1, 1)
    report = {row["table_name"]: row for row in run_cli("compact", catalog_path)}
    assert (report["places"]["rows_before"], report["places"]["rows_after"]) == (2, 2)

    assert run_cli("search", catalog_path)["data"] == [
        {
            "id": "t-1",
            "parent_id": "mall",
            "country_code": "US",
            "region_code": "AZ",
            "city_name": "Mesa",
            "point": {"type": "Point", "coordinates": [-112.074, 33.4884]},
            "category": "Auto",
            "sub_category": "Tires",
            "polygon": {
                "type": "Polygon",
                "coordinates": [
                    [
                        [-112.075, 33.488],
                        [-112.073, 33.488],
                        [-112.074, 33.489],
                        [-112.075, 33.488],
                    ]
                ],
            },
            "location_name": "Wheel House",
            "postal_code": "08501",
            "operation_hours": {"Sun": []},
        }
    ]
    assert run_cli("search", catalog_path, '{"name":"Wheel"}') == {"data": []}
    assert run_cli("search", catalog_path, '{"category":"Tires"}')["error"].startswith(
        "No Categories found."
    )
    with pytest.raises(SystemExit, match="isn't a valid"):
        run_cli("search", catalog_path, "{bad")
    capsys.readouterr()

    run_cli("withdraw", catalog_path, "--batch", "1")
    assert run_cli("search", catalog_path)["error"].startswith("No cities found.")


def test_runs_job_by_name(spark, small, tmp_path):
    main(["run", "spatial_layout", small.folder, str(tmp_path)])
    for folder in ("result", "written"):
        assert spark.read.parquet(str(tmp_path / folder)).count() == len(small.places)
