"""Registry gaps on made-up packs and users."""

from sluice.operators.reports import registry_gaps


def test_every_folder_of_a_pack_is_compared(spark):
    packs = spark.createDataFrame([(1, "ana"), (1, "bia"), (2, "ana"), (3, "ana")], "pack_id long, username string")
    registry = spark.createDataFrame([(1, "ana"), (2, "ana"), (4, "caio")], "pack_id long, user_resp string")
    assert sorted(map(tuple, registry_gaps(packs, registry).collect())) == [
        (1, "other_user", "bia", "ana"), (3, "unregistered", "ana", None), (4, "no_folder", None, "caio")]
