from reelgauge.cli import main

main()
