"""sluice: a PySpark engine for taking in and cataloguing donated data files.

Two jobs live here.

* Intake: turn a listing of users' upload folders into DataFrames, find the
  donation packs, check each file's extension, owner and SHA-256 digest,
  publish new content to a hash-named store, keep an append-only origin
  catalog and stage land-parcel shapefiles.
* Jurisdictions: extract subdivisions from knowledge-graph triples, conform
  them to a country/subdivision hierarchy and query that hierarchy.

Everything is expressed as DataFrame transformations so that Catalyst can
prune, push down and plan the shuffles; Python runs on executors only to
decode archives and shapefiles and to write store files.
"""

__version__ = "0.1.0"
