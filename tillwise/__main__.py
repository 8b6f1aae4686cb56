import sys

from tillwise.cli import main

sys.exit(main())
