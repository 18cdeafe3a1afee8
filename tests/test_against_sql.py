"""Test the relational jobs against equivalent DuckDB SQL queries."""

import pytest

from placeloom.jobs import (
    exports,
    exports_sql,
    import_steps,
    import_steps_sql,
    imports,
    imports_sql,
    reports,
    reports_sql,
    searches,
    searches_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_jobs_concurrently

REFERENCE_SQL = {
    imports.placeholder_upgrade_merge: imports_sql.UPGRADED_PLACEHOLDERS,
    imports.place_refresh_upsert: imports_sql.REFRESHED_DIRECTORY,
    imports.catalog_sink: imports_sql.CATALOG_COLUMN_COUNTS,
    import_steps.row_validation: import_steps_sql.ROW_VERDICTS,
    import_steps.key_conflicts: import_steps_sql.DUPLICATE_KEYS,
    import_steps.brand_dimension: import_steps_sql.NEW_BRANDS,
    import_steps.city_dimension: import_steps_sql.NEW_CITIES,
    import_steps.category_hierarchy: import_steps_sql.NEW_CATEGORIES,
    import_steps.tag_dimension: import_steps_sql.NEW_TAGS,
    import_steps.resolve_keys: import_steps_sql.RESOLVED_KEYS,
    import_steps.poi_tag_bridge: import_steps_sql.NEW_PLACE_TAGS,
    import_steps.import_notices: import_steps_sql.IGNORED_VALUES,
    import_steps.poi_append: import_steps_sql.NEW_PLACES,
    import_steps.orphan_parents: import_steps_sql.ORPHAN_PARENTS,
    import_steps.placeholder_parents: import_steps_sql.PLACEHOLDERS,
    import_steps.parent_link: import_steps_sql.MERGED_LINKS,
    searches.city_filter: searches_sql.PLACES_BY_CITY,
    searches.name_filter: searches_sql.PLACES_BY_NAME,
    searches.category_expand: searches_sql.CATEGORY_EXPANSIONS,
    exports.catalog_csv_export: exports_sql.CATALOG_AS_DELIVERY,
    exports.spatial_layout: exports_sql.GRID_CELLS,
    reports.feed_profile: reports_sql.COLUMN_PROFILE,
    reports.feed_drift: reports_sql.DRIFTED_VALUES,
    reports.place_history: reports_sql.PLACE_VERSIONS,
    reports.catalog_integrity: reports_sql.DANGLING_LINKS,
    reports.geography_rollup: reports_sql.GEOGRAPHY_TOTALS,
    reports.top_brands_by_region: reports_sql.LEADING_BRANDS,
    reports.tag_pairs: reports_sql.RELATED_TAGS,
    reports.density_tiles: reports_sql.TILE_COUNTS,
    streams.stream_search_sessions: streams_sql.SEARCH_SESSIONS,
    streams.stream_feed_quality: streams_sql.DELIVERY_QUALITY,
}


@pytest.fixture(scope="session")
def outcomes(spark, data):
    return run_jobs_concurrently(spark, REFERENCE_SQL, data)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(outcomes, data, job):
    actual = outcomes[job].result()
    expected = data.sql(REFERENCE_SQL[job])
    assert actual.column_names == expected.column_names
    assert expected.num_rows
    assert_same_rows(actual, expected)
