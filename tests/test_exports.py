"""Tests for star schema and station map behavior not covered by the reference SQL."""

import json
from pathlib import Path

import pytest

from chargelake.errors import ConfigurationError
from chargelake.exports.station_map import export_map
from chargelake.register.merge import build_merged_listings
from tests import made_up


def test_map_export_is_idempotent_and_writes_one_geojson_feature_per_line(
    spark, tmp_path
):
    rows = [
        {
            "id_station_itinerance": "S1",
            "coordonneesxy": "[2.5, 48]",
            "nom_station": 'Évry\n"A"',
        },
        {
            "id_station_itinerance": "S1",
            "coordonneesxy": "[0, 0]",
            "id_pdc_itinerance": "P1",
        },
        {"id_station_itinerance": "S2", "coordonneesxy": "48, 2.5"},
    ]
    national_df = made_up.make_dataframe(spark, "stations", rows)
    paris_df = made_up.make_dataframe(spark, "paris_stations", [])
    for _ in range(2):
        assert (
            export_map(build_merged_listings(national_df, paris_df), str(tmp_path)) == 1
        )
    (line,) = "".join(map(Path.read_text, tmp_path.glob("part-*"))).splitlines()
    assert json.loads(line) == {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [2.5, 48.0]},
        "properties": {
            "id_station_itinerance": "S1",
            "nom_station": 'Évry\n"A"',
            "point_ids": ["P1"],
            "max_power_kw": None,
        },
    }

    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ConfigurationError, match="notes.txt"):
        export_map(build_merged_listings(national_df, paris_df), str(tmp_path))
