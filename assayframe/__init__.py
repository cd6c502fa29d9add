"""assayframe: chemical screening ingest on Spark.

Reads structure-data (SDF) records, zip archives of SDF files and a wide
tab-separated label sheet, and turns them into machine-learning tables:
compounds, assay outcomes, an assay numbering, one label row per distinct
chemical structure, and per-structure feature maps.  Every step is a
function over DataFrames so Catalyst plans, prunes and distributes it.
"""

__version__ = "0.1.0"
