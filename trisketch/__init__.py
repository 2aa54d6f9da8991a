"""Triangle counting and frequency analytics on Apache Spark."""

from trisketch.arguments import ItemRange
from trisketch.functions.coloring import ColorHash, Coloring, draw_hashes
from trisketch.functions.sketching import SketchShape

__all__ = ["ColorHash", "Coloring", "ItemRange", "SketchShape", "draw_hashes"]
__version__ = "0.1.0"
