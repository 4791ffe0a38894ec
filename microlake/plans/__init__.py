"""End-to-end jobs over the microdata tables. Every ``exam_*``, ``student_*``,
``passenger_*`` and ``post_*`` function here takes a session and the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame; pipelines with their own inputs
(``exam_lake``, ``features_from_archives``, ``mean_age_with_export``) take paths instead."""
