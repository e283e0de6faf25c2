"""Every query with reference SQL returns what that SQL returns, on two folders of tables.

The SQL restates each query's result over the landing tables in DuckDB, independently of the
Spark plans. ``odd`` holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from omnicohort.plans import (
    changes,
    coverage,
    enrichment,
    integrity,
    loading,
    longitudinal,
    maintenance,
    metabolites,
    profiles,
    questions,
)
from tests.helpers import assert_same_rows, duck

PAIRS = [
    (questions.older_subjects, questions.OLDER_SUBJECTS_SQL, False),
    (questions.bmi_range, questions.BMI_RANGE_SQL, True),
    (questions.subject_visits, questions.SUBJECT_VISITS_SQL, False),
    (questions.subjects_with_layer, questions.SUBJECTS_WITH_LAYER_SQL, False),
    (questions.peak_kegg_ids, questions.PEAK_KEGG_IDS_SQL, False),
    (questions.age_summary, questions.AGE_SUMMARY_SQL, False),
    (questions.pathway_counts, questions.PATHWAY_COUNTS_SQL, True),
    (questions.max_abundance, questions.MAX_ABUNDANCE_SQL, False),
    (questions.age_bmi, questions.AGE_BMI_SQL, False),
    (questions.age_bmi_density, questions.AGE_BMI_DENSITY_SQL, False),
    (loading.load_subject, loading.LOAD_SUBJECT_SQL, False),
    (loading.load_sample, loading.LOAD_SAMPLE_SQL, False),
    (loading.load_visits, loading.LOAD_VISITS_SQL, False),
    (loading.load_abundance, loading.LOAD_ABUNDANCE_SQL, False),
    (loading.load_annotation, loading.LOAD_ANNOTATION_SQL, False),
    (loading.load_rejects, loading.LOAD_REJECTS_SQL, False),
    (loading.reject_summary, loading.REJECT_SUMMARY_SQL, False),
    (loading.new_samples, loading.NEW_SAMPLES_SQL, False),
    (loading.matrix_header_entities, loading.MATRIX_HEADER_ENTITIES_SQL, False),
    (loading.numeric_token_parse, loading.NUMERIC_TOKEN_PARSE_SQL, False),
    (loading.category_value_counts, loading.CATEGORY_VALUE_COUNTS_SQL, False),
    (loading.file_load_report, loading.FILE_LOAD_REPORT_SQL, False),
    (loading.entity_missingness, loading.ENTITY_MISSINGNESS_SQL, False),
    (profiles.entity_summary, profiles.ENTITY_SUMMARY_SQL, False),
    (profiles.sample_summary, profiles.SAMPLE_SUMMARY_SQL, False),
    (profiles.normalized_abundance, profiles.NORMALIZED_ABUNDANCE_SQL, False),
    (profiles.abundance_zscores, profiles.ABUNDANCE_ZSCORES_SQL, False),
    (profiles.top_entities_per_sample, profiles.TOP_ENTITIES_PER_SAMPLE_SQL, False),
    (profiles.differential_abundance_ir_is, profiles.DIFFERENTIAL_ABUNDANCE_SQL, False),
    (profiles.entity_sspg_correlation, profiles.ENTITY_SSPG_CORRELATION_SQL, False),
    (profiles.subject_entity_stats, profiles.SUBJECT_ENTITY_STATS_SQL, False),
    (coverage.subject_layer_coverage, coverage.SUBJECT_LAYER_COVERAGE_SQL, False),
    (coverage.subjects_with_all_layers, coverage.SUBJECTS_WITH_ALL_LAYERS_SQL, False),
    (coverage.sample_layer_presence, coverage.SAMPLE_LAYER_PRESENCE_SQL, False),
    (coverage.cohort_demographics, coverage.COHORT_DEMOGRAPHICS_SQL, False),
    (coverage.visits_per_subject, coverage.VISITS_PER_SUBJECT_SQL, False),
    (coverage.visit_id_variants, coverage.VISIT_ID_VARIANTS_SQL, False),
    (metabolites.peak_kegg_sets, metabolites.PEAK_KEGG_SETS_SQL, False),
    (metabolites.chemical_class_counts, metabolites.CHEMICAL_CLASS_COUNTS_SQL, False),
    (metabolites.pathway_peak_counts, metabolites.PATHWAY_PEAK_COUNTS_SQL, False),
    (metabolites.metabolite_abundance, metabolites.METABOLITE_ABUNDANCE_SQL, False),
    (metabolites.pathway_abundance_by_sample, metabolites.PATHWAY_ABUNDANCE_BY_SAMPLE_SQL, False),
    (metabolites.kegg_abundance_by_sample, metabolites.KEGG_ABUNDANCE_BY_SAMPLE_SQL, False),
    (integrity.audit_primary_keys, integrity.AUDIT_PRIMARY_KEYS_SQL, False),
    (integrity.audit_foreign_keys, integrity.AUDIT_FOREIGN_KEYS_SQL, False),
    (integrity.orphan_samples, integrity.ORPHAN_SAMPLES_SQL, False),
    (integrity.conflicting_cells, integrity.CONFLICTING_CELLS_SQL, False),
    (integrity.distinct_abundance, integrity.DISTINCT_ABUNDANCE_SQL, False),
    (integrity.sample_delivery_history, integrity.SAMPLE_DELIVERY_HISTORY_SQL, False),
    (integrity.matrix_schema_drift, integrity.MATRIX_SCHEMA_DRIFT_SQL, False),
    (longitudinal.load_visit_dates, longitudinal.LOAD_VISIT_DATES_SQL, False),
    (longitudinal.subject_longitudinal_change, longitudinal.SUBJECT_LONGITUDINAL_CHANGE_SQL, False),
    (longitudinal.entity_time_trend, longitudinal.ENTITY_TIME_TREND_SQL, False),
    (enrichment.pathway_enrichment_ir_is, enrichment.PATHWAY_ENRICHMENT_SQL, False),
    (changes.release_changes, changes.RELEASE_CHANGES_SQL, False),
    (maintenance.unify_sample_ids, maintenance.UNIFY_SAMPLE_IDS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_reference_sql(spark, request, folder, fn, sql, ordered):
    source_dir = request.getfixturevalue(folder)
    actual = fn(spark, source_dir).collect()
    expected = duck(source_dir).execute(sql).fetchall()
    assert_same_rows(actual, expected, ordered=ordered)
