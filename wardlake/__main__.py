import sys

from wardlake.cli import main

sys.exit(main())
