"""caseflow: disease-surveillance reporting on Spark.

Cleans a case registry extract, electronic lab reports and a testing vendor's
results, links them, resolves one status and one record per person and
publishes daily counts, positivity, lab turnaround and data-quality audits.
Every step is a DataFrame-to-DataFrame function over built-in Spark
expressions, so Catalyst plans the whole job and nothing passes through the
Spark driver.
"""

__all__ = ["config"]
