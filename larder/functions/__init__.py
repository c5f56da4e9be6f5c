"""Native column expressions for cleaning received text (see ``clean``)."""

from larder.functions import clean

__all__ = ["clean"]
