from tests.fixtures import duck, root, spark  # fixtures

__all__ = ["duck", "root", "spark"]
