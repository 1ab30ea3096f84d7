import sys

from orbitmart.cli import main

sys.exit(main())
