from __future__ import annotations

from burdenmart.plans.audits.delivery_checks import check_population_payloads
from tests.builders import make_payloads
from tests.comparing import sorted_rows
from tests.dirty_data import MALFORMED_BODIES


def test_payload_must_be_single_strict_json_array_of_objects(spark, data_dir_with):
    valid_bodies = ["[]", "[{}]", ' [{}, {"V": "],[", "x": [1]}]\n']
    data_dir = data_dir_with(
        ibge_payloads=make_payloads(MALFORMED_BODIES, valid_bodies)
    )
    verdicts = sorted_rows(
        check_population_payloads(spark, data_dir), "fetch_id", "verdict"
    )
    malformed = [(1, "malformed")] * len(MALFORMED_BODIES)
    assert verdicts == [*malformed, (2, "empty"), (2, "empty"), (2, "ok")]
