"""starframe: Spark analytics for the output of direct N-body star-cluster simulations.

Snapshot tables (headers, stars, binaries, triples) and run logs are turned
into derived tables -- enriched rows, Lagrangian profiles, compact-binary
catalogs, star histories, hierarchical triples, orbit geometry, density
histograms -- for every run and snapshot in one Spark plan, and kept current
incrementally as new output arrives.
"""

__version__ = "0.1.0"
