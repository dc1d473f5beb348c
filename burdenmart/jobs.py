"""Registry of jobs by name. A job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from burdenmart.plans import end_to_end
from burdenmart.plans.analyses import burden, costs, flows, race, stays, summaries
from burdenmart.plans.audits import (
    completeness,
    delivery_checks,
    staging_checks,
    star_checks,
)
from burdenmart.plans.ingest import (
    admissions,
    compaction,
    population,
    reissues,
    relational,
    staging,
)
from burdenmart.plans.models import clusters, facilities, forecast, linkage, outcomes
from burdenmart.plans.reports import dashboards, over_time, places
from burdenmart.plans.warehouse import (
    build,
    fixed_members,
    refresh,
    restatement,
    serving,
)
from burdenmart.sources import landing
from burdenmart.streaming import records, totals

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "Ingest": (
        admissions.stage_admissions,
        admissions.ingest_month_status,
        admissions.resume_ingest,
        landing.scan_admissions,
        population.stage_population,
        population.stage_payload_members,
        population.upsert_population,
        population.fill_population_gaps,
        population.municipality_label_history,
        reissues.reload_months,
        reissues.upsert_admissions,
        reissues.delivery_changes,
        staging.drop_repeated_loads,
        compaction.compact_staging,
        staging.typed_admissions,
    ),
    "Warehouse": (
        build.dim_calendar,
        build.dim_patient,
        build.dim_diagnosis,
        build.dim_locality,
        build.dim_facility,
        build.fact_admissions,
        build.fact_population,
        build.fact_unique_members,
        build.build_warehouse,
        fixed_members.facts_from_stored_dimensions,
        refresh.extend_facility_dimension,
        refresh.refresh_fact_months,
        restatement.restate_after_corrections,
        serving.warehouse_sql_query,
        serving.publish_fact_to_database,
        serving.publish_warehouse,
        relational.warehouse_from_database,
        end_to_end.delivery_to_dashboard,
    ),
    "Reports": (
        dashboards.report_overview,
        dashboards.report_state_rates,
        dashboards.report_municipality_rates,
        dashboards.report_demographic,
        dashboards.report_severity,
        dashboards.report_per_capita,
        dashboards.report_trend,
        dashboards.sliced_measures,
        dashboards.measure_report,
        dashboards.slicer_cube,
        over_time.drill_across_quarters,
        over_time.yearly_change_by_disease,
        over_time.cost_change_breakdown,
        over_time.rolling_twelve_months,
        over_time.seasonal_index,
        over_time.municipal_trend_slopes,
        places.top_facilities,
        places.interstate_flows,
        places.smoothed_municipal_rates,
    ),
    "Audits": (
        delivery_checks.load_counts_by_file,
        delivery_checks.quarantine_admissions,
        delivery_checks.profile_landed_fields,
        delivery_checks.check_population_payloads,
        staging_checks.fact_row_funnel,
        staging_checks.repeated_admission_numbers,
        staging_checks.age_field_audit,
        staging_checks.unrecognised_codes,
        staging_checks.suspect_population_estimates,
        completeness.reporting_delay,
        completeness.expected_final_admissions,
        completeness.facility_reporting_gaps,
        star_checks.star_integrity,
        star_checks.dimension_fanout_audit,
        star_checks.population_coverage,
    ),
    "Analyses": (
        burden.attributable_burden,
        burden.secondary_only_burden,
        burden.years_of_life_lost,
        burden.scenario_costs,
        burden.intensive_care_days,
        race.redistribute_unknown_race,
        costs.cost_concentration,
        costs.cost_outliers,
        summaries.approx_cost_quantiles,
        summaries.approx_distinct_admissions,
        summaries.approx_frequent_diagnosis_pairs,
        stays.daily_beds,
        stays.probable_readmissions,
        stays.episodes_of_care,
        flows.care_regions,
        flows.referral_hub_scores,
    ),
    "Models": (
        facilities.facility_standardised_mortality,
        facilities.facility_cost_effects,
        outcomes.death_risk_model,
        outcomes.cost_model,
        forecast.forecast_admissions,
        clusters.municipality_clusters,
        linkage.link_patient_records,
        linkage.patients_by_disease,
    ),
    "Streams": (
        records.stream_stage_admissions,
        records.stream_distinct_admissions,
        totals.stream_dashboard_totals,
        totals.stream_weekly_admissions,
        totals.stream_municipal_rates,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
