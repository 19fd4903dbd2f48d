"""clickrank: per-user clickstream features, destination ranking and scoring on Spark.

The package turns a user table and a raw click log into one behavioural
feature row per user, fits encoders and MLlib models, ranks each user's most
likely destinations, evaluates rankings, and scores online requests in batch
or as a stream.  Every operator is a DataFrame-to-DataFrame function so that
Catalyst plans, prunes and pushes filters down to the scan.

Layout:
    sources    - table readers and writers (Parquet, CSV, saved state, logs)
    functions  - column expressions and fixed vocabularies
    operators  - reusable DataFrame operators (cleaning, profiles, encoders,
                 sampling, models, ranking metrics, scoring)
    plans      - named jobs that read a data folder and return a DataFrame
    streaming  - Structured Streaming versions of the online jobs
"""

__version__ = "0.1.0"
