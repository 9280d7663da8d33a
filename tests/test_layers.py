"""Check that package dependencies follow the layer order documented in the README."""

import re
from pathlib import Path

import clippulse

LAYERS = [
    {"settings", "schemas", "session", "support"},
    {"functions"},
    {"operators"},
    {"sources", "warehouse"},
    {"reports", "models"},
    {"jobs", "streaming", "refresh"},
    {"plans", "cli", "__init__", "__main__"},
    {"llm"},
]
LEVEL = {name: level for level, names in enumerate(LAYERS) for name in names}


def test_no_module_imports_from_a_higher_layer():
    root = Path(clippulse.__file__).parent
    for module in root.rglob("*.py"):
        module_level = LEVEL[module.relative_to(root).parts[0].removesuffix(".py")]
        imports = re.findall(
            r"^from clippulse(?:\.| import )(\w+)", module.read_text(), re.MULTILINE
        )
        assert [name for name in imports if LEVEL[name] > module_level] == [], module
