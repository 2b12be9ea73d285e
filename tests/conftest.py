from tests.support.fixtures import data_dir, odd_dir, pictures, spark

__all__ = ["data_dir", "odd_dir", "pictures", "spark"]
