"""cohortspark: cohort building and clinical phenotyping on Spark.

Health records in the OMOP common data model and wearable-device minute data
go in; analysis-ready feature tables come out. Everything is a DataFrame
transformation planned by Catalyst: extractors select events by code set,
the feature step lines them up against a cohort's index dates and reduces
them, and the wearable cleaners turn minute data into daily measures.
"""

__version__ = "0.1.0"
