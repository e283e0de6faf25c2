"""omnicohort: a Spark-native loader and query library for multi-omics cohort studies.

Landing tables of delivered text lines (subjects, three sample-by-entity matrices and a
metabolite annotation file) are cleaned into six tables: ``subject``, ``sample``, ``visits``,
``abundance``, ``annotation`` and ``rejects``. Queries over them are plain DataFrame plans.
"""

from omnicohort.cohort import Cohort
from omnicohort.sources.dataset import Dataset

__all__ = ["Cohort", "Dataset"]
