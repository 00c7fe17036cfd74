"""Where the tables come from and where results go."""

from marketlens.sources.catalog import CatalogDataset
from marketlens.sources.dataset import Dataset, MissingTableError
from marketlens.sources.tables import Tables

__all__ = ["CatalogDataset", "Dataset", "MissingTableError", "Tables"]
