import sys

from transit_risk.cli import main

sys.exit(main())
