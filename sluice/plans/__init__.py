"""Jobs: functions of ``(spark, tables_dir)`` that read the deployment's tables
from one folder, compose the operators and return the result DataFrame."""
