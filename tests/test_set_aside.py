"""What jobs set aside is written where it can be read back, by every run."""

import pytest

from lakeshore.plans import manifests, persons


@pytest.mark.parametrize(
    ("job", "kind", "expected"),
    [
        (persons.shred_person_docs, "quarantine/persons", persons.check_strict_person_ids),
        (manifests.shred_manifests, "quarantine/manifests", lambda s, d: manifests.malformed_manifests(manifests._manifests(s, d))),
    ],
)
def test_written_once_per_run(spark, odd_dir, tmp_path, job, kind, expected):
    before = spark.conf.get("spark.lakeshore.root")
    spark.conf.set("spark.lakeshore.root", str(tmp_path))
    try:
        want = expected(spark, odd_dir).count()
        for _ in range(2):
            job(spark, odd_dir)
        found = [spark.read.parquet(str(run)).count() for run in (tmp_path / kind).iterdir()]
    finally:
        spark.conf.set("spark.lakeshore.root", before)
    assert len(found) >= 2 and set(found) <= {want}
