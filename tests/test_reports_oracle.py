"""Report jobs against their reference SQL."""

import pytest

from sluice.plans import reports, reports_sql as sql
from tests.oracle import assert_same_rows, duck_rows

CASES = {
    "verify_checksums": sql.VERIFY_CHECKSUMS_SQL,
    "tampered_uploads": sql.TAMPERED_UPLOADS_SQL,
    "manifest_coverage": sql.MANIFEST_COVERAGE_SQL,
    "pack_completeness": sql.PACK_COMPLETENESS_SQL,
    "registry_gaps": sql.REGISTRY_GAPS_SQL,
    "donor_contributions": sql.DONOR_CONTRIBUTIONS_SQL,
    "donor_pack_timeline": sql.DONOR_PACK_TIMELINE_SQL,
    "rejection_reasons_by_user": sql.REJECTION_REASONS_BY_USER_SQL,
    "intake_status_rollup": sql.INTAKE_STATUS_ROLLUP_SQL,
    "top_users_by_valid_bytes": sql.TOP_USERS_BY_VALID_BYTES_SQL,
    "largest_files_per_jurisdiction": sql.LARGEST_FILES_PER_JURISDICTION_SQL,
    "file_type_mismatch": sql.FILE_TYPE_MISMATCH_SQL,
    "duplicate_content_groups": sql.DUPLICATE_CONTENT_GROUPS_SQL,
    "relisted_changed_files": sql.RELISTED_CHANGED_FILES_SQL,
    "files_changed_after_acceptance": sql.FILES_CHANGED_AFTER_ACCEPTANCE_SQL,
    "folder_layout_audit": sql.FOLDER_LAYOUT_AUDIT_SQL,
    "flatten_pack_descriptors": sql.FLATTEN_PACK_DESCRIPTORS_SQL,
    "descriptor_vs_tree_check": sql.DESCRIPTOR_VS_TREE_CHECK_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_mid(spark, sf_mid, name):
    assert_same_rows(getattr(reports, name)(spark, sf_mid), sf_mid, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same_rows(getattr(reports, name)(spark, odd), odd, CASES[name])


def test_approx_distinct_within_five_percent(spark, sf_mid):
    exact = {c: (dict(v)["n"], dict(v)["d"]) for c, v in duck_rows(sf_mid, sql.EXACT_DISTINCT_CONTENTS_BY_COUNTRY_SQL)}
    rows = reports.approx_distinct_contents_by_country(spark, sf_mid).collect()
    assert {r.country for r in rows} == set(exact)
    for r in rows:
        n_files, n_distinct = exact[r.country]
        assert r.n_files == n_files
        assert abs(r.approx_distinct - n_distinct) <= 0.05 * n_distinct


def test_approx_quantiles_within_rank_bounds(spark, sf_mid):
    sizes = {}
    for ext, size in duck_rows(sf_mid, sql.SIZES_BY_EXT_SQL):
        sizes.setdefault(ext, []).append(size)
    rows = reports.approx_size_quantiles_by_ext(spark, sf_mid).collect()
    assert {r.ext for r in rows} == set(sizes)
    for r in rows:
        group = sizes[r.ext]
        n = len(group)
        assert r.n_files == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for s in group if s <= v)
            assert (q - 0.01) * n <= below <= (q + 0.01) * n + 1, (r.ext, q, v, below, n)
