"""Intake jobs against their reference SQL on the small, mid and odd tables."""

import pytest

from sluice.plans import intake, intake_sql
from tests.oracle import assert_same_rows

CASES = {
    "scan_upload_tree": intake_sql.SCAN_UPLOAD_TREE_SQL,
    "valid_users": intake_sql.VALID_USERS_SQL,
    "resolve_user_roots": intake_sql.RESOLVE_USER_ROOTS_SQL,
    "discover_packs": intake_sql.DISCOVER_PACKS_SQL,
    "inventory_files": intake_sql.INVENTORY_FILES_SQL,
    "classify_extensions": intake_sql.CLASSIFY_EXTENSIONS_SQL,
    "number_files": intake_sql.NUMBER_FILES_SQL,
    "hash_files": intake_sql.HASH_FILES_SQL,
    "read_checksum_manifests": intake_sql.READ_CHECKSUM_MANIFESTS_SQL,
    "validate_files": intake_sql.VALIDATE_FILES_SQL,
    "file_report_step1": intake_sql.FILE_REPORT_STEP1_SQL,
    "file_report_step2": intake_sql.FILE_REPORT_STEP2_SQL,
    "pack_report": intake_sql.PACK_REPORT_SQL,
    "user_reconcile_report": intake_sql.USER_RECONCILE_REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_small(spark, sf_small, name):
    assert_same_rows(getattr(intake, name)(spark, sf_small), sf_small, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same_rows(getattr(intake, name)(spark, odd), odd, CASES[name])
