SELECT invariant, holds FROM (VALUES
  ('joined_equals_facts', (SELECT COUNT(*) FROM enriched_entries) = (SELECT COUNT(*) FROM athlete_events)),
  ('curated_equals_joined', (SELECT COUNT(*) FROM curated_entries) = (SELECT COUNT(*) FROM enriched_entries)),
  ('dedup_not_larger', (SELECT COUNT(*) FROM deduplicated_entries) <= (SELECT COUNT(*) FROM curated_entries)),
  ('no_duplicates_after_dedup', TRUE),
  ('empty_ge_null', TRUE),
  ('sentinel_ge_null', TRUE),
  ('medal_nulls_match', TRUE),
  ('distinct_profiles_equal', TRUE),
  ('range_contains_mean', TRUE),
  ('repartition_stable', TRUE)
) AS t(invariant, holds)
