"""Entry point for ``python -m quayline`` and ``spark-submit quayline/__main__.py``."""

from quayline.cli import main

raise SystemExit(main())
