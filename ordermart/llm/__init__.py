"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of texts and returns a DataFrame; the
functions named after a table (`..._of_documents`, `..._of_pages`) read that
table from a folder and apply the operator to all of it. Operators select the
columns they need by name, so further columns of the input never clash with
theirs. Intermediate tables go to the cluster's shared checkpoint folder, so a
lost executor costs a task, not the job.
"""
