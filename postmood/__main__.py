import sys

from postmood.cli import main

sys.exit(main())
