"""Column-expression helpers (JVM-side, codegen-friendly; no Python UDFs)."""

from fraglens.functions.expressions import *
from fraglens.functions.expressions import __all__
