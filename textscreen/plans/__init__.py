"""Named jobs: each public function takes ``(spark, root)``, where ``root`` is the folder
holding the stored tables, and returns the job's result as a DataFrame."""
