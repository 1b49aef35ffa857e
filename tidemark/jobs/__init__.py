"""Ready-to-run jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per catalog table. Parameters a
team would vary (clock, layout, retention length) are keyword arguments whose defaults
describe the fleet's standing configuration.
"""
