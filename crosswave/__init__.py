"""crosswave: ex-post survey harmonization as Spark DataFrame jobs.

Many survey waves code the same questions differently. crosswave finds equivalent
questions by their labels, profiles every level into an editable crosswalk,
recodes the long answer cells through it, attaches fieldwork dates, calibrates
weights and reports weighted estimates per wave and country.

Subpackages:

- ``functions``: column expressions (canonical answer codes, label slugs, fieldwork dates).
- ``sources``: declared-schema readers and writers for the survey tables and wave files.
- ``operators``: DataFrame-to-DataFrame steps (selection, cells, codebook, crosswalk,
  weights, estimates, catalogue reports, profiling).
- ``plans``: the two end-to-end harmonization jobs and runnable jobs per table.
- ``streaming``: incremental versions of the dictionary, crosswalk and frequency jobs.
"""

__version__ = "0.1.0"
