import sys

from vaxlake.cli import main

sys.exit(main())
