import sys

from chargelake.cli import main

sys.exit(main())
