"""tractwise: a Spark-native health-insurance risk warehouse.

The library loads patient and claim extracts into a validated warehouse, rolls census-tract
public-health measures up to counties, models chronic-disease prevalence on a fairness-approved
set of predictors, clusters counties into risk tiers, and quotes, underwrites and issues policies
in bulk.  Every job is a DataFrame plan; Catalyst and adaptive execution choose the physical
strategy.

Layout:
    sources/    reading extracts and public files, fingerprints, a small committed-batch store
    functions/  column expressions (exact rounding, ages, sentinels)
    operators/  reusable DataFrame operators (dedupe, surrogate keys, data-quality checks)
    plans/      the business jobs: warehouse load, indicators, features, models, tiers, quoting
    streaming/  the same loads driven by Structured Streaming
    jobs        one function per named job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
