import sys

from gambit.cli import main

sys.exit(main())
