from __future__ import annotations

from pyspark.sql import functions as F

from burdenmart import session
from burdenmart.plans.analyses.stays import deduplicate_stays
from burdenmart.plans.records import staged_admissions
from tests.builders import make_admission


def test_partition_size_is_bounded_as_patient_count_grows(
    spark, data_dir_with, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    rows = [
        make_admission(munic_res=f"32{municipality:04}")
        for municipality in range(3_000)
    ]
    stays_df = deduplicate_stays(staged_admissions(spark, data_dir_with(raw_sih=rows)))
    partition_sizes = [
        n for _, n in stays_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000
    assert max(partition_sizes) < 150
